"""Business questions, reports, serving views, measured weather and end-to-end jobs."""
