"""Month-end close, reporting and planning on Spark for a subscription and services business."""

from closeline.chart import Chart
from closeline.periods import Close, Period
from closeline.sources.books import Books

__all__ = ["Books", "Chart", "Close", "Period"]
