"""Reading and writing tables, topics and the alert changelog."""
