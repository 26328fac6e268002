"""Window frame helpers. Frames over the same ordered window share one shuffle and sort."""

from pyspark.sql import Window, WindowSpec


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)
