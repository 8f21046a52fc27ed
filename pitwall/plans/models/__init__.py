"""Statistical models of results and lap times, fitted on all rows."""
