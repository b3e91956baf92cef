"""Reading the landed feeds and warehouse tables, parsing records, and the dated lake."""
