"""Table-level operators on bars, daily KPIs, events and reports."""
