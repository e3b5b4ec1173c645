"""Sources: the input topic, the city dictionary and the landing CSV exports."""
