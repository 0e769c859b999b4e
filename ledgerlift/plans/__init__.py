"""The upgrade's jobs per area, each as a DataFrame function and as a job over an
extract folder, with the SQL that states the same result where it can."""
