"""Sources: table readers, mail decoding and workbook expansion."""
