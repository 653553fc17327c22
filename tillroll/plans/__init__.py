"""The two batch jobs and the business logic shared across the project."""
