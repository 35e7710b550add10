"""Clean, current and historical tables derived from the bronze history."""
