"""The four win prediction models. All train on partitioned samples; only sums and weights are collected."""
