"""The exception that jobs raise when data validation fails."""


class ValidationError(RuntimeError):
    """Raised when a job's input or output fails a consistency check."""


def require(condition: bool, message: str) -> None:
    """Raise `ValidationError` with `message` if `condition` is false."""
    if not condition:
        raise ValidationError(message)
