SELECT s.*, target_price_next_6h, target_price_next_24h
FROM $tick_signals s JOIN $forward_labels USING (price_sk)
