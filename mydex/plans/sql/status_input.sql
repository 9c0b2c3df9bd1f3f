-- Lines entering status-conflict removal: orders with a zero net item count dropped.
SELECT * FROM net_item_count WHERE cnt_item IS DISTINCT FROM 0
