"""Write pages as WARC archives, read archives, and assemble their records into captures."""
