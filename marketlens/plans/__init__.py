"""Jobs: warehouse builders, reports, data-quality checks and analyses, as DataFrame plans."""
