"""Data-quality reports on the uploads, their notifications, the ticket export and its updates."""
