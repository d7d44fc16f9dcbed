"""Exceptions raised by jobs."""


class InputError(ValueError):
    """An input is missing or not in the expected format."""


class CheckFailed(RuntimeError):
    """A result violated an invariant and was not published."""
