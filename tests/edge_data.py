"""Hand-written landing copies for edge cases (made up for the tests, not real customers)."""

import datetime as dt

HEADER = ("transaction_id,customer_id,customer_name,account_number,branch_id,region,amount,"
          "transaction_type,event_time,received_time")

HOUR_10 = "landing/feed_0001/transactions_2024_01_15_10.csv"
HOUR_11 = "landing/feed_0001/transactions_2024_01_15_11.csv"

LINES_10 = [
    HEADER,
    "1,10,Cust A,ACC10,1,EAST,100.00,DEBIT,2024-01-15 10:00:00,2024-01-15 10:30:00",
    "2,10,Cust A,ACC10,1,EAST,50.00,CREDIT,2024-01-15 10:00:00,2024-01-15 10:30:01",
    "3,11,Cust B,ACC11,2,WEST,20.00,DEBIT,2024-01-15 08:30:00,2024-01-15 10:30:00",
    "4,11,Cust B,ACC11,2,WEST,30.00,DEBIT,2024-01-15 08:29:59,2024-01-15 10:30:00",
    "5,12,,,2,,10.00,,2024-01-15 10:05:00,2024-01-15 10:04:00",
    "6,10,Cust A,ACC10,1,EAST,40.00,DEBIT,2024-01-15 08:20:00,2024-01-15 10:10:00",
    "6,10,Cust A,ACC10,1,EAST,40.00,DEBIT,2024-01-15 08:20:00,2024-01-15 10:50:00",
    "7,,Cust C,ACC13,,WEST,5.00,CREDIT,2024-01-15 10:10:00,2024-01-15 10:11:00",
    "8,10,Cust A,ACC10,1,WEST,-15.00,DEBIT,2024-01-15 10:00:00.900,2024-01-15 10:30:01.100",
    "9,10,Cust A,ACC10,1,EAST,abc,DEBIT,2024-01-15 10:00:00,2024-01-15 10:01:00",
    "10,10,Cust A,ACC10,1,EAST,NaN,DEBIT,2024-01-15 10:00:00,2024-01-15 10:01:00",
    "11,10,Cust A,ACC10,1,EAST,1.00,DEBIT,2024-01-15 10:00:00,",
    ",10,Cust A,ACC10,1,EAST,1.00,DEBIT,2024-01-15 10:00:00,2024-01-15 10:01:00",
    "3000000000,10,Cust A,ACC10,1,EAST,1.00,DEBIT,2024-01-15 10:00:00,2024-01-15 10:01:00",
]

LINES_11 = [
    HEADER,
    "12,10,Cust A,ACC10,1,EAST,70.00,DEBIT,2024-01-15 10:20:00,2024-01-15 11:05:00",
    "13,11,Cust B,ACC11,2,WEST,25.00,CREDIT,2024-01-15 11:10:00,2024-01-15 11:11:00",
    "1,10,Cust A,ACC10,1,EAST,100.00,DEBIT,2024-01-15 10:00:00,2024-01-15 11:20:00",
]

DELIVERED_10 = dt.datetime(2024, 1, 15, 11, 1)
DELIVERED_11 = dt.datetime(2024, 1, 15, 12, 1)


def copy_rows(file_name, delivered_at, lines):
    return [(file_name, delivered_at, i, line) for i, line in enumerate(lines, start=1)]


def landing_frame(spark, rows):
    return spark.createDataFrame(rows, "file_name string, delivered_at timestamp, line_no int, line string")
