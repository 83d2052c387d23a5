"""Models trained on the data mart. Each fits on aggregates, needing one pass over the reports."""
