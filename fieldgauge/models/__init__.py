"""Profile-based models for fault detection, column roles, salary imputation and clustering."""
