"""DataFrame operators that take their column names and roles as arguments."""
