"""DataFrame -> DataFrame operators: landing, cleaning, enrichment, star schema, reports, history and analyses."""
