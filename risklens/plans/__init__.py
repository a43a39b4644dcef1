"""Jobs: each is a function of a Spark session and the folder holding the raw exports."""
