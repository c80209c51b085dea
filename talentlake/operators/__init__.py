"""General-purpose DataFrame operators, designed so that a skewed key cannot overload a task."""
