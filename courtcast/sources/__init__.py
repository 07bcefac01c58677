"""Readers for league tables and delivered files, and storage for job outputs."""
