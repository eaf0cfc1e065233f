from listenlake.cli import main

main()
