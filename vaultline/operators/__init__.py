"""DataFrame operators: cleaning, facts, fraud signals, reports, sampling, models."""
