"""Jobs that write data: file staging, table loading and maintenance, and publishing."""
