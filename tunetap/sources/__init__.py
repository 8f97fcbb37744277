"""Sources: landed feed files, topic records and the stored page table."""
