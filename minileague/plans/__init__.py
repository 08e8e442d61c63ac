"""End-to-end plans over a whole landed season."""

from minileague.plans.league import League

__all__ = ["League"]
