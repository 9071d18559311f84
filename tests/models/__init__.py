"""Sequential Python reference implementations for jobs with no SQL equivalent. Each function is named after its job."""
