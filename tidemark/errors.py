"""What went wrong, from a Spark error and its causes."""

from __future__ import annotations


class LoadError(ValueError):
    """A table that could not be loaded, with its source and the cause."""


def explain(error: BaseException) -> str:
    """The whole messages of an error and its causes, outermost first.

    Python often shows only that a call into Spark failed, and Spark wraps the
    cause in a report of the failed job; both are left out when the cause is known.
    """
    java = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    messages = []
    while java is not None:
        messages.append((java.getMessage() or java.toString()).strip())
        java = java.getCause()
    causes = [m for m in messages if not m.startswith("Job aborted")]
    return "\n".join(dict.fromkeys(causes or messages)) or str(error).strip() or type(error).__name__
