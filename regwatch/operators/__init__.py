"""``DataFrame -> DataFrame`` building blocks of the screen, grouped by layer."""
