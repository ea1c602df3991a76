"""Sources and sinks: landed lines, stations, reviews, workbooks, model tables, CSV export."""
