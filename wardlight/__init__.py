"""Profile, clean, link and analyse a city's service requests with Spark."""
