"""Table sources and sinks: landed tables, layer tables, CSV landing text."""
