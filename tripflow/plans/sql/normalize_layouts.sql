SELECT *, make_timestamp(epoch_us(dropoff_datetime))::DATE AS dropoff_date FROM typed_lines
