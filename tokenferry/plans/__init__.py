"""Jobs and reports over the deployment's tables, each taking the session and
the folder holding the tables."""
