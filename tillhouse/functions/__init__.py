"""Column expressions shared by all jobs: the calendar, sales measures and the validation rules."""
