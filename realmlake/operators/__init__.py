"""Game logic as DataFrame-to-DataFrame transformations that do not read files or the system clock."""
