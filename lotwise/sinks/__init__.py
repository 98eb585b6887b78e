"""Writers for semicolon-delimited tables and text reports, with matching readers."""
