"""Jobs: operators composed over stored tables, from landed sources to reports."""
