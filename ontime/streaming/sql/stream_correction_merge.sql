-- include: ontime.jobs flight_corrections_merge
