"""Transform a raw JSON feed into validated warehouse tables and reports with Spark."""

__version__ = "0.1.0"
