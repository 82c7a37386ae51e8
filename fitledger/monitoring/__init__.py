"""Job history, scheduler events, notifications and reports."""
