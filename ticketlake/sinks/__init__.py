"""Table storage and file exports."""
