"""Job definitions and orchestration of tasks in table dependency order."""
