"""User-facing exceptions and argument validators."""

from __future__ import annotations


class InvalidArgument(ValueError):
    """A job parameter is malformed or out of range."""


class MissingInput(FileNotFoundError):
    """An input path matches no file, or a stored table has never been written."""


class BadInput(ValueError):
    """An input line could not be parsed in strict mode."""


def validate_integer(name: str, value: int | str, minimum: int) -> int:
    """Validate that ``value`` is a whole number of at least ``minimum`` and return it as an int."""
    text = str(value)
    if not (text.isascii() and text.isdigit()) or int(text) < minimum:
        raise InvalidArgument(
            f"{name} must be a whole number of at least {minimum}, got {value!r}"
        )
    return int(text)


def non_negative(name: str, value: float) -> float:
    """Validate that ``value`` is finite and non-negative and return it as a float."""
    if not 0 <= value < float("inf"):
        raise InvalidArgument(
            f"{name} must be a finite number of at least 0, got {value!r}"
        )
    return float(value)


def positive(name: str, value: float) -> float:
    """Validate that ``value`` is finite and positive and return it as a float."""
    if not 0 < value < float("inf"):
        raise InvalidArgument(f"{name} must be a finite number above 0, got {value!r}")
    return float(value)
