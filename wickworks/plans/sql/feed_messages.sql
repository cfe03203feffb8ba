SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(datetime)) AS datetime,
                           make_timestamp(epoch_us(received_at)) AS received_at)
FROM bar_feed
