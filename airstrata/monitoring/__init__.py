"""Job monitoring and alerting for failed tasks and slow runs."""
