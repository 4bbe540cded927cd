"""Jobs over tables read as streams, checkpointed so a restart neither loses nor repeats rows."""
