"""Find bots, item duplication and other economic exploits in game event logs with Spark."""

__version__ = "0.1.0"
