"""Jobs that write data: the matching cycle, store maintenance and user-facing exports."""
