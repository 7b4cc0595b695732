"""Report plans: each function composes operators into one business result."""
