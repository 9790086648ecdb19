"""Fault injection for testing job recovery."""


class SimulatedFailure(Exception):
    """Failure injected during a recovery drill."""


def stop(*_) -> None:
    """Raise `SimulatedFailure`. Pass this as a callback to abort the calling job."""
    raise SimulatedFailure
