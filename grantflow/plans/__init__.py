"""Reports and jobs: calls, calendars, participation reports, checks and update jobs."""
