"""Models of learners and questions, fitted and applied with Spark."""
