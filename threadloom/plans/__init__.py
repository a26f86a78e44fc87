"""Load planning: file selection, community filtering and batch assignment."""
