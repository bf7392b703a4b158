"""Reading and writing: raw exports, layer datasets, catalog tables and topics."""
