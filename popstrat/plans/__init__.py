"""Plans: k-means, model artifacts, scoring, reports and end-to-end jobs."""
