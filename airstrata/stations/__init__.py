"""Station listings, sensor inventories and their change history."""
