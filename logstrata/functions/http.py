"""Column expressions for HTTP methods and status codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Methods that have their own count column in the hourly reports.
COUNTED_METHODS = ("GET", "POST", "HEAD")
STANDARD_METHODS = (
    *COUNTED_METHODS,
    "PUT",
    "DELETE",
    "PATCH",
    "OPTIONS",
    "CONNECT",
    "TRACE",
)


def method_count_column(method: str) -> str:
    """Return the name of the report's count column for an HTTP method."""
    return f"no_{method.lower()}"


def status_in_class(min_class: int, max_class: int | None = None) -> Column:
    """Check whether ``status_code`` is in a class (5 for 5xx) or an inclusive range of classes."""
    return F.col("status_code").between(
        min_class * 100, (max_class or min_class) * 100 + 99
    )
