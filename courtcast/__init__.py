"""Season features, win models and knockout odds for head-to-head leagues, computed on Spark."""

from courtcast.session import build_session
from courtcast.sources.league import League

__all__ = ["League", "build_session"]
