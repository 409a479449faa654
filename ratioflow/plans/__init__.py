"""Jobs: staging and marts materialised as tables, loads, exports, refreshes."""
