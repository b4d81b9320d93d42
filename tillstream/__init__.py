"""Retail sale events on Spark: intake, topics, revenue windows, sinks, audits and models."""

from tillstream.session import get_session, prepare
from tillstream.workspace import Workspace

__all__ = ["Workspace", "get_session", "prepare"]
