"""Revenue, conversion and product reports from the event archive."""
