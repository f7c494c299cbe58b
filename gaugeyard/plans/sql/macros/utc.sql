make_timestamp(epoch_us($argument))
