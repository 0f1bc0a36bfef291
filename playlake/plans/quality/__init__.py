"""Raw file validation and data quality audits of loaded documents."""
